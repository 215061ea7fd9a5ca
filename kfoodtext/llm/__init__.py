"""Jobs that prepare documents as training text for language models.

Every operator takes DataFrames and returns a DataFrame. Python code inside
tasks works on Arrow batches of bounded size; documents are never cut short.
Nothing else in the library depends on this package.
"""
