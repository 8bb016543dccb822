"""Reports and batch jobs: each reads the raw feeds from a folder and builds on the operators."""
