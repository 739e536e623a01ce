"""Text corpus preparation for language-model training: filtering, deduplication and packing.

The operators take a DataFrame with the columns ``doc_id`` and ``text``. They all normalise it with
:func:`skyhex.llm.corpus.prepare_documents`, so edge cases are handled consistently:

* null text is treated as an empty string;
* rows with a null id are dropped;
* rows are deduplicated by id, keeping the one whose text sorts last;
* other columns are ignored, regardless of their names;
* empty input produces an empty DataFrame with the usual output schema.
"""
