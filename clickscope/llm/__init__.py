"""Operators that prepare text for training language models.

Each module holds one operator as functions over DataFrames, and a query that
applies it to the tables of a folder:

* ``token_counts``     - tokens per section of a document
* ``exact_copies``     - documents with the same text
* ``language``         - language of a document and of its words
* ``quality``          - a learned quality score
* ``near_copies``      - documents with nearly the same text
* ``encoding``         - token ids of a text, and the text back from them
* ``fuzzy_lines``      - lines that repeat with small changes
* ``page_text``        - main text of web pages
* ``passages``         - passages that repeat across documents
* ``contamination``    - test items inside documents
* ``pieces``           - piece ids of a text, and the text back from them
* ``spelling``         - spelling variants among the words of all texts
* ``manifest``         - a tree of digests over a table, and the proof of each row
"""
