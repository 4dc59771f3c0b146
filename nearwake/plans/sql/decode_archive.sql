-- Every decoded message.
SELECT * FROM messages
