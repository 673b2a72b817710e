"""Reading and writing: Parquet tables, text folders and SequenceFiles."""
