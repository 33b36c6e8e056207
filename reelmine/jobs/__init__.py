"""End-to-end jobs: each reads its inputs, computes a result and writes it in its output format."""
