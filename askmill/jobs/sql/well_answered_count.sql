SELECT count(*) AS questions FROM well_answered_questions
