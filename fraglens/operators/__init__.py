"""DataFrame -> DataFrame building blocks of the fragment analytics."""
