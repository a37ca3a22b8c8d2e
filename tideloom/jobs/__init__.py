"""End-to-end batch jobs that read input files and write tables. Jobs can be rerun or resumed."""
