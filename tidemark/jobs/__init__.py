"""Ready-to-run jobs over a folder of feeds, grouped by subject.

Every job is a function `job(spark, data_dir, ...) -> DataFrame`. Jobs that write data take an
`output` folder and return the written rows. Rerunning with the same folder overwrites a batch
job's results, and resumes a streaming or merge job. Without `output`, each call writes to a new
folder under `spark.checkpoint.dir`.

A resumed job processes the rows added to its feed since the last run. Windowed streams flush their
open windows at the end of a run and reject further input, unless they are run with `final=False`.

The `.sql` files next to the jobs are equivalent single-node reference queries; see
`plain_sql.load_sql_query`.
"""
