"""Sources and sinks: Parquet input tables, JSON Lines exports, published tables."""

from tidings.sources.sinks import CatalogTarget, JdbcTarget, ParquetTarget

__all__ = ["CatalogTarget", "JdbcTarget", "ParquetTarget"]
