"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, count tokens and pack.

Documents are DataFrame rows with a ``text`` column and, for operators that compare rows, an integer ``doc_id``. Unless
documented otherwise, an operator returns every input row, including duplicates, and adds its output columns. These
overwrite input columns of the same name, all other columns pass through, and empty input produces empty output.
"""
