"""DataFrame transformations. They compose with ``DataFrame.transform`` and write no output.

*Points* are raw device messages and *readings* are consolidated rows, unique by ``device`` and
``ts``. Both are expected in the form returned by ``dustline.sources``, with null for missing values.
"""
