"""Operators that turn raw text, pages and chat logs into training data for language models."""
