"""Text search: term lists, word frequencies, an inverted index and handle occurrences."""
