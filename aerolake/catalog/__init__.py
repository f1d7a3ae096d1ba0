"""SQL over registered tables and files, and catalog tables: external,
declared, materialized results."""
