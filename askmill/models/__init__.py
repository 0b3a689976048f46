"""Models of questions, answers and users, trained with MLlib."""
