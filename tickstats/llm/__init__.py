"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the standard
tables. Task code is shipped by value, so executors need only numpy, pandas, pyarrow and,
for the token operators, the tokenizers package."""

from tickstats.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)
