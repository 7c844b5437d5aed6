SELECT * FROM accepted_messages
