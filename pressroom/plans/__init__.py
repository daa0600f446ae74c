"""Ready-made jobs: ``job(spark, folder) -> DataFrame``.

Each job reads the named tables of a table folder (see
:mod:`pressroom.sources.tables`), applies the operators and returns the lazy
result; nothing runs until the caller acts on it.  Jobs with choices (a
category, an account, a page) use the module's defaults; call the operators
directly for other choices.
"""
