"""Steps of a training-data pipeline over web pages, documents and embeddings.

Each module holds one operator with its own interface and the job that
applies it to the stored tables with the default parameters. Nothing else in
the library depends on this subpackage.
"""
