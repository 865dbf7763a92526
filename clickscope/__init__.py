"""clickscope: customer and clickstream analytics on Spark DataFrames.

The package is organised by role:

* ``sources``   - declared table schemas, readers, seeded table generators and sinks;
* ``functions`` - Column-level helpers (name normalisation, hour truncation, tokens);
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, metrics,
  sessions, exact ranks, dashboard figures, models, text features);
* ``plans``     - end-to-end jobs that read a folder of tables and return a result;
* ``streaming`` - Structured Streaming versions of the click and inbox jobs.
"""

__version__ = "0.1.0"
