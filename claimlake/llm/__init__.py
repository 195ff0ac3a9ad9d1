"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator; :mod:`.queries` applies them to a folder of corpus tables.
The tokenizer files that some operators read are small, fixed vocabularies: their content is
read once on the driver and travels with the tasks, so executors need no such folder.
"""
