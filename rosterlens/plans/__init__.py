"""The roster analyses, composed from the operators."""
