SELECT * FROM question_answer_join
