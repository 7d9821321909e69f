gender, partner, dependents, phoneservice, multiplelines, internetservice, onlinesecurity, onlinebackup,
deviceprotection, techsupport, streamingtv, streamingmovies, contract, paperlessbilling, paymentmethod
