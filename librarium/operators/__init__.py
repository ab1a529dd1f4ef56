"""DataFrame -> DataFrame building blocks of the catalog service."""
