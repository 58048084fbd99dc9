"""Archive-wide summaries of results and quality control metrics."""
