"""Input table readers, and result writers that let interrupted jobs be rerun safely."""
