"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and leaves the distribution to
Spark; Python inside tasks works on whole Arrow batches with numpy.

* ``quality``      - document rules and host verdicts from shrunk failure rates.
* ``topk``         - exact inner-product search with the threshold algorithm.
* ``substrings``   - removal of long word sequences that occur more than once.
* ``packing``      - order-preserving packing of token streams into sequences.
* ``chat``         - one training example per assistant turn.
* ``mixing``       - sources mixed to target weights by Pareto order sampling.
* ``warc``         - web archives and their globally ordered capture index.
* ``licences``     - licence notices recognised by their sentences.
* ``neardup``      - near-duplicate groups by circulant MinHash.
* ``toxicity``     - a sparse FTRL-proximal text classifier.
* ``spelling``     - words one edit apart, found in a permuterm index.
* ``centroids``    - clusters around k centroids, searched exactly.
* ``language_model`` - log-probabilities of texts by a backoff n-gram automaton.

``words``, ``staging`` and ``components`` hold what several of them share.
"""
