"""DataFrame transforms: staging, the star tables, gates, loading and analytics."""
