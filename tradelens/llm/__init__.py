"""Preparing text, pages, conversations and vectors for training language models.

Each module holds one operator on DataFrames and the job that applies it to
a table of a data folder:

* ``near_duplicates``: groups documents whose word shingles nearly agree;
* ``packing``: tokenizes documents and packs them into full sequences;
* ``passages``: finds long passages that repeat across documents and cuts them;
* ``language``: predicts the language of a text from byte contexts;
* ``vectors``: groups embedding vectors by cosine similarity;
* ``chat``: renders conversations in a template that reads back exactly;
* ``page_text``: takes the article text out of web pages;
* ``spot_signatures``: fingerprints texts and measures how alike they are;
* ``mixing``: schedules sources in proportion to target weights;
* ``sharding``: deals documents into shards of nearly equal size;
* ``hard_negatives``: finds vectors of other labels that score nearly as high as true matches;
* ``quality``: judges texts by many rough rules, weighed by how right each one is;
* ``centroids``: clusters vectors around centroids with exact distances.

Nothing outside this package imports it.
"""
