"""Operators for preparing language-model training data from large document tables.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``tidemark.llm.queries`` applies them to a folder of tables with production settings.
"""
