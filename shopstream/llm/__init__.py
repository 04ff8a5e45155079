"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise:

- words are delimited by ASCII whitespace, and null text is treated as empty;
- rows with a null `doc_id` sort last;
- rows with the same `doc_id` and text get the same result, while rows with the same `doc_id` but different text
  are distinct documents;
- other columns are passed through or ignored, and an output column overwrites an input column of the same name;
- empty input produces an empty DataFrame with the usual output schema;
- each text is loaded in full and must fit in a task's memory, but groups of texts do not have to.

Intermediate results are checkpointed to `spark.checkpoint.dir`, so losing an executor requires recomputing at
most one step.
"""
