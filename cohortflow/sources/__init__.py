"""Reading source tables and lookup lists, and writing marts, failures and exports."""

from cohortflow.sources.storage import StoredTable, new_run_dir, shared_root
from cohortflow.sources.tables import read_source, scan_source, source_partitions, source_version

__all__ = ["StoredTable", "new_run_dir", "read_source", "scan_source", "shared_root", "source_partitions", "source_version"]
