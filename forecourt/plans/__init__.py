"""End-to-end jobs that read the store, run operators, publish outputs and report results."""
