"""Named jobs. Each function takes ``(spark, tables_dir)``, reads the parquet tables it needs
from ``tables_dir`` and returns a DataFrame; jobs that store files write them under the
run folder given by ``lineloom.session.output_dir`` and return what they stored, read back."""
