"""Operators that prepare a text corpus for training language models.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and
``embedding``. Ids are integers. Operators that compute metrics return only the id and their output
columns, while those that filter, edit or reorder rows return exactly the input columns. Other input
columns therefore cannot collide with names used here. Nothing else in the library imports this
package.
"""
