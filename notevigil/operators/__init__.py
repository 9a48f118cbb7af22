"""Analysis pipeline steps, each taking DataFrames and returning a DataFrame.

Most steps operate on a *sentence frame*, which has one row per sentence. Its scalar columns identify
the sentence and hold any attributes of the note. Its array columns are the annotation layers
computed so far: `pieces` (the tokens), `chunks`, `mentions` and `context`. A step that needs a model
table explodes sentences into token rows, joins the table, and aggregates the result into a new layer.
"""
