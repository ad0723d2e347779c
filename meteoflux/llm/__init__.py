"""Operations for preparing text corpora for language-model training.

Each module holds one operator, which takes a DataFrame of documents, and a
query function ``(spark, tables_dir)`` that applies it to the whole stored
table. The package stands alone: nothing else in ``meteoflux`` imports it.

Rules that hold for every operator here:

* Only the named id and text columns are read; further columns are ignored,
  whatever their names.
* A null text counts as an empty text, and a row with a null id is a document
  like any other. Each input row is handled once, so repeated rows give
  repeated results.
* An empty table gives an empty result with the same columns.
"""
