"""Report datasets for five business questions and eight dashboard panels."""
