"""Operations that turn raw text, pages and vectors into training data.

Every operator takes DataFrames and column names, reads only the columns it
is told to, and ignores any others, so clashing names do no harm.  Work that
Spark's own functions cannot express runs in Arrow batches inside tasks;
Spark does all partitioning, shuffling and joining.

* ``packing``       documents into fixed-length token sequences
* ``language``      language identification
* ``licenses``      license notices quoted in documents
* ``mixing``        sources mixed to target weights
* ``neighbours``    approximate nearest neighbours
* ``recurrent``     language-model scores
* ``simhash``       near-duplicate documents by fingerprint
* ``minhash``       near-duplicate documents by shared word shingles
* ``inner_product`` exact highest inner products
* ``toxicity``      toxic documents
* ``warc``          web archives, written and read in parallel
* ``merkle``        one hash for a dataset, proofs for its rows
* ``trie``          beginnings that conversations share
* ``queries``       the operators bound to the tables of a warehouse folder
"""
