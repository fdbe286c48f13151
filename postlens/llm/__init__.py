"""Operations for preparing language-model training text from document tables."""
