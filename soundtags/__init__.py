"""soundtags: multi-label street sound analytics as Spark DataFrame operators.

The package turns sound clips and annotator votes into feature and label
tables, trains one MLlib random forest per sound label, scores clips in batch
or as a stream, and reports which sounds occur, how many per clip and which
occur together.

Layout:

- ``sources``   readers and writers: tables, CSV, audio folders, model store
- ``functions`` column expressions: naming rules, coercion, tokens, decisions
- ``operators`` DataFrame -> DataFrame operators: consensus, datasets,
  profiles, reports, metrics, audio features, models
- ``plans``     end-to-end jobs over a folder of tables
- ``streaming`` Structured Streaming jobs for the live paths
"""

__all__ = ["schema"]
