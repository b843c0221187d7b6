"""Sources and sinks: input tables, headed CSV files, stored datasets and models."""

from labelkit.sources.tables import TABLES, cut_lineage, read_table, scratch_path, shared_dir, stored, table_path

__all__ = ["TABLES", "cut_lineage", "read_table", "scratch_path", "shared_dir", "stored", "table_path"]
