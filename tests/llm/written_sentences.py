"""Individually written, non-templated sentences with PII spans annotated ⟦like this⟧.

All people, addresses, numbers, keys and passwords are fictitious test data.
"""

ENGLISH = """
If the door is locked, ring me at ⟦020 7946 0958⟧ and I'll come down.
Her new mobile is ⟦07700 900461⟧, the old one fell in a lake.
Questions? Our landlord answers on ⟦(415) 555-0132⟧ most evenings.
Text ⟦2125550188⟧ when you land.
Patient record, DOB: ⟦17 February 1984⟧, no known allergies.
Grandpa was born on ⟦March 3rd, 1931⟧ in a farmhouse.
Date of birth (as on the form): ⟦04/11/1992⟧
Drop the parcel at ⟦42 Main St⟧ if nobody answers.
They moved to ⟦1187 North Willow Creek Road⟧ last spring.
The flat at ⟦9b Orchard Close⟧ is hers.
Don't laugh, but my password is ⟦fluffy2011⟧ on every site.
The wifi passcode: ⟦Tr0ub4dor&3⟧
My PIN is ⟦4821⟧, please don't write it down.
Her National Insurance number is ⟦QQ 12 34 56 C⟧ according to payroll.
He showed passport ⟦K04827731⟧ at the gate.
Wire the deposit to ⟦GB29 NWBK 6016 1331 9268 19⟧ by Friday.
I paid with the Amex, ⟦3714 496353 98430⟧, and it bounced.
Mail me: ⟦pat dot lee at postbox dot example⟧
export SERVICE_API_KEY=⟦zq8Hn2LwP0xv7TkR5mYc9Bd3⟧
Please forward this to Mrs. ⟦Ada Thornbury⟧ in accounts.
The profiler reported call stack depth 12345678 before it died.
Open quarterly_sales_report_2023_final.xlsx and check the totals.
See https://docs.example/guides/v2/getting-started/install for details.
The bridge opened on 17 February 1984 after years of delay.
About 8 336 817 people live in the city.
Your order 112-4471902-5583 has shipped.
The password is incorrect, try again.
It ran from 1914-1918 and changed the map.
The file weighs 1073741824 bytes.
The new edition has ISBN 978-0-306-40615-7.
"""
GERMAN = """
Du erreichst mich tagsüber unter ⟦030 23125 447⟧ im Büro.
Meine Handynummer lautet ⟦0171 3920045⟧, schreib einfach.
Bei Rückfragen: Tel. ⟦089/99998-120⟧
Ruf bitte ⟦(040) 66969 310⟧ an, sobald du da bist.
Sie wurde am ⟦3. März 1975⟧ geboren und wuchs in Kiel auf.
Geburtsdatum: ⟦28.09.1988⟧
Der Antragsteller, geb. ⟦12. Oktober 1960⟧, war anwesend.
Wir wohnen jetzt in der ⟦Hauptstraße 5⟧, gleich neben dem Bäcker.
Bitte an ⟦Lindenweg 23a⟧ liefern.
Sein Büro liegt in der ⟦Frankfurter Allee 112⟧ im Hinterhaus.
Absender: ⟦Karl-Marx-Str. 8⟧
Mein Passwort ist ⟦Sonnenblume77⟧ und bleibt es auch.
Das Kennwort lautet ⟦xK4!pq9z⟧ für den Gastzugang.
Seine Steuer-ID ist ⟦86 095 742 719⟧ laut Bescheid.
Personalausweis Nr. ⟦T22000129⟧ wurde vorgelegt.
Überweise die Miete auf ⟦DE89 3704 0044 0532 0130 00⟧ bis Montag.
Die Kreditkarte ⟦5500 1234 5678 9011⟧ wurde gesperrt.
Schreib an ⟦jürgen.groß@beispiel.example⟧ oder komm vorbei.
Der geheime Schlüssel: ⟦7fA9kLm2Qx8ZpW4nRt6Yb1Vc⟧
Ich heiße ⟦Greta Sonnleitner⟧ und suche eine Wohnung.
Die Rechnung 2023-0048812 ist noch offen.
Der Vertrag gilt ab dem 01.04.2021 für zwei Jahre.
Am 9. November 1989 fiel die Mauer.
Das Haus kostet 1.250.000 Euro.
Artikelnummer 4006381333 ist ausverkauft.
Das Passwort ist abgelaufen und muss erneuert werden.
Die Datei heißt protokoll_sitzung_2022_entwurf.docx und liegt im Ordner.
Die Stadt hat 3 645 000 Einwohner.
Der Zug fährt um 14:35:00 von Gleis 7.
Sendungsnummer 00340434161094 ist unterwegs.
"""
FRENCH = """
Appelez-moi au ⟦06 39 98 12 34⟧ après dix-huit heures.
Son fixe, c'est le ⟦01.99.00.45.67⟧ depuis le déménagement.
Je suis joignable au ⟦0639984410⟧ toute la semaine.
Portable : ⟦07 00 12 98 76⟧
Elle est née le ⟦1er août 1990⟧ à Nantes.
Date de naissance : ⟦23/06/1957⟧
Né le ⟦14 décembre 2001⟧, il vient d'avoir son permis.
J'habite au ⟦12 rue de la Paix⟧ depuis dix ans.
Envoyez le colis au ⟦148, boulevard Saint-Michel⟧ avant jeudi.
Ses parents sont au ⟦3 bis impasse des Lilas⟧ maintenant.
Nouvelle adresse : ⟦27 avenue Victor Hugo⟧
Mon mot de passe est ⟦Croissant#42⟧ mais ne le dis à personne.
mdp : ⟦azerty1984⟧
Numéro de sécurité sociale : ⟦2 84 02 75 116 005 42⟧
Son passeport ⟦12AB34567⟧ expire en mai.
Voici mon IBAN ⟦FR14 2004 1010 0505 0001 3M02 606⟧ pour le remboursement.
J'ai réglé avec la carte ⟦4970 1012 3456 7891⟧ hier soir.
Écrivez à ⟦claire arobase courrier point example⟧ pour vous inscrire.
Le jeton d'accès est ⟦Hq3v9XbT6mK1wZr8Lp5Nc2Ds⟧ jusqu'à demain.
Le dossier de Madame ⟦Odile Marchandeau⟧ est complet.
La commande 7745120983 partira lundi.
La loi du 9 décembre 1905 reste en vigueur.
Le budget atteint 12 500 000 € cette année.
Mise à jour le 05/03/2022 par l'équipe.
Le mot de passe est obligatoire pour continuer.
Téléchargez rapport-annuel-2021-version-courte.pdf sur le site.
La facture n° 2022-118-4471 a été payée.
La commune compte 2 161 000 habitants.
Le match a fini à 21:47:10 précises.
Référence du produit : 310-552-8841
"""
SPANISH = """
Llámame al ⟦612 345 678⟧ cuando llegues.
Mi teléfono es el ⟦91 123 45 67⟧ por las mañanas.
Escríbele por WhatsApp al ⟦655010203⟧ si hay cambios.
Celular: ⟦55 5555 0142⟧
Nació el ⟦5 de mayo de 1978⟧ en Sevilla.
Fecha de nacimiento: ⟦30-01-1995⟧
La paciente, nacida el ⟦21 de septiembre de 1949⟧, ingresó ayer.
Vivo en la ⟦calle Mayor 14⟧, encima de la farmacia.
Mándalo a ⟦Avenida de la Constitución, 87⟧ por favor.
Su domicilio es ⟦C/ Alcalá nº 201⟧ desde enero.
Nos mudamos al ⟦Paseo del Prado 6⟧ en verano.
Mi contraseña es ⟦Girasol_2020⟧ para el correo.
Clave: ⟦pq77Zt!a⟧
Su DNI es ⟦12345678Z⟧ según el contrato.
Presentó el NIE ⟦X1234567L⟧ en la oficina.
Haz la transferencia a ⟦ES91 2100 0418 4502 0005 1332⟧ hoy mismo.
La tarjeta ⟦4548-8120-4940-0005⟧ caduca en junio.
Mi correo es ⟦nuria arroba buzon punto example⟧ por si acaso.
El token secreto es ⟦b7Kd2Mx9Qw4Rt8Zp1Lv6Hn3C⟧ y no debe publicarse.
Me llamo ⟦Inés Valderrama⟧ y soy de León.
El pedido 4491027765 llegará el martes.
La constitución se aprobó el 6 de diciembre de 1978.
El piso vale 1.180.000 euros.
Actualizado el 12/10/2023 a mediodía.
La contraseña es incorrecta, inténtalo otra vez.
Abre informe_ventas_2022_definitivo.csv con la hoja de cálculo.
La ciudad tiene 3 223 334 habitantes.
Número de serie 8841-2210-77 del motor.
La clave es practicar todos los días.
Visita https://tienda.example/productos/2024/ofertas-de-verano hoy.
"""
SENTENCES = [
    line
    for text in (ENGLISH, GERMAN, FRENCH, SPANISH)
    for line in text.strip().splitlines()
]
