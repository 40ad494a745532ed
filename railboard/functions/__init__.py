"""Column expressions shared by every job: JSON access, hashes, times, rules, labels."""
