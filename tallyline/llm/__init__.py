"""Text preprocessing for LLM training: extract, clean, deduplicate, mix, pack and store.

Documents have ``doc_id`` and ``text`` columns. Every operator treats null text as empty, handles
text of any length without truncation, and returns an empty result for empty input. Operators read
only the columns they name, so extra input columns never collide with internal ones.
"""
