"""DataFrame-to-DataFrame operators: staging, the star schema and reports."""
