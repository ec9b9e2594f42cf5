SELECT * FROM student_history
