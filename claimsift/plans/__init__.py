"""Restartable batch jobs that chain operators and write each stage to an output folder."""
