"""End-to-end batch jobs that read input tables, chain operators and write the results."""
