"""Preparing text for language-model training: de-duplication, fingerprints,
packing, language identification, tokenizing, HTML extraction and vector search.

Every operator takes and returns DataFrames and keeps its general interface;
`starling.llm.queries` applies each one to a whole table.
"""
