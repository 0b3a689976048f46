SELECT * FROM question_answer_join WHERE asked_on = answered_on
