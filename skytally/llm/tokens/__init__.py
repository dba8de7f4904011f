"""Tokenization, token counting and packing into training sequences."""
