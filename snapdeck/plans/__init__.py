"""End-to-end jobs that read sources and write the stored tables."""
