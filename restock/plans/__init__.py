"""End-to-end jobs: the nightly build, incremental maintenance and report refreshes."""
