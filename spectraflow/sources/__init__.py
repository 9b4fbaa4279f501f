"""Readers that turn raw lab tables or folders of files into DataFrames."""
