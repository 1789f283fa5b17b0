"""Operations for preparing language-model training data, each a function of a documents table."""
