"""Models trained on billing histories and labelled questions."""
