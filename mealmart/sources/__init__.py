"""Source readers. Each declares an explicit schema to avoid a schema inference pass."""
