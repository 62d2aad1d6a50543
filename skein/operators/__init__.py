"""``DataFrame -> DataFrame`` building blocks: parsing, words, lines, ordering, traffic, grades, pairs."""
