SELECT * FROM ${answer_stage_question} ORDER BY ALL LIMIT 5
