"""lineloom: batch ETL jobs and column-level lineage over archives of recorded Spark plans.

The package treats stored execution plans and listener messages as tables, so a whole
archive of runs is traced, paired, stamped and stored with DataFrame and SQL operations.

Subpackages:
    sources    - readers for parquet tables, CSV folders, stored plan documents, messages
    functions  - column expressions shared by the jobs (JSON tests, text formats, paths)
    plans      - per-plan catalogs, operation graphs and column lineage
    operators  - relational building blocks, event pairing, graph reachability, archive sinks
    streaming  - Structured Streaming versions of the pairing, archive and report jobs
    jobs       - one function per named job, each taking (spark, tables_dir)
"""

__all__ = ["sources", "functions", "plans", "operators", "streaming", "jobs"]
