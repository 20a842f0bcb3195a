"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix, encode.

Documents are rows with an integer `doc_id` and a string `text`. A word is a sequence of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.

The rest of the library does not depend on this package.
"""
