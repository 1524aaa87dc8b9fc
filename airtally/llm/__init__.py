"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text`. Nothing else in the library imports this
package, so it can be left out of an installation.
"""
