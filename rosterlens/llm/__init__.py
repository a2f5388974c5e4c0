"""Preparing large text corpora for language-model training.

Each module holds one operator as plain functions from DataFrame to
DataFrame; ``queries`` applies them to the tables of a folder with
production settings. Nothing else in the library imports this package.
"""
