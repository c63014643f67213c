"""Readers that turn raw inputs (feed payloads, corpus rows and files, lexicon and vector lines, tables) into typed DataFrames."""
