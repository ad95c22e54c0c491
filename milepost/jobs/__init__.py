"""End-to-end jobs from raw text files to published outputs."""
